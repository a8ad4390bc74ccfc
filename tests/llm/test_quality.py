"""Text measures against plain Python, and limits that follow each source."""

import math
import random
import re
from collections import Counter

from relata.llm.quality import COUNTS, RATIOS, judged, measured


def counts_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "a b c a b c", "x " * 200, "é b \U0001f600 #*$ a|b\n\nA\r\nA\r\n a\n a"]
    texts += [rng.choice([" ", "\n", " \t"]).join(rng.choices("abcde#", k=rng.randint(0, 60))) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, n_words int")
    for row in measured(docs).select("id", "text", "measures.*").collect():
        assert tuple(row)[2:7] == counts_of(texts[row["id"]]), texts[row["id"]]
    assert COUNTS == ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quantile(values, share):
    """The smallest value that at least this share of all values doesn't exceed."""
    return sorted(values)[max(0, math.ceil(share * len(values)) - 1)]


def test_verdicts_match_plain_python(spark):
    rng = random.Random(4)

    def text(group):
        words = [f"w{rng.randrange(10 ** rng.randint(1, 4 + group))}" + "#" * (rng.random() < 0.1 * group) for _ in range(rng.randint(45, 90))]
        return "".join(w + rng.choice([" ", " ", "\n"]) for w in words + words[:9] * rng.choice([0, 0, 0, 3]))

    places = [("en", "a", 0), ("en", "b", 2), ("de", "a", 1), (None, None, 0), ("de", "a", 4)]
    rows = [(i, text(group), lang, source) for i in range(30) for lang, source, group in places]
    rows += [(90, text(0).replace("w", "w###"), "en", "a"), (91, text(0).replace("w", "#w"), "de", "a"), (92, text(0).upper() * 2, "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = [r.asDict(recursive=True) for r in judged(measured(docs), prior_rows=20).collect()]

    def limit(of, ratio):
        values = [r["measures"][ratio] for r in of]
        return 3 * quantile(values, 0.95) - 2 * quantile(values, 0.5)

    for row in found:
        m = row["measures"]
        group = [r for r in found if (r["lang"], r["source"]) == (row["lang"], row["source"])]
        lang = [r for r in found if r["lang"] == row["lang"]]
        kept = m["n_words"] >= 50 and 2 * m["n_repeat_words"] <= m["n_words"]
        for ratio, count in RATIOS.items():
            wide = (len(lang) * limit(lang, ratio) + 20 * limit(found, ratio)) / (len(lang) + 20)
            most = (len(group) * limit(group, ratio) + 20 * wide) / (len(group) + 20)
            kept = kept and m[ratio] - 2 * math.sqrt(m[ratio] / m[count]) <= most
        assert row["kept"] == kept, row
    refused = sum(not r["kept"] and not r["base_failed"] for r in found)
    assert 0 < refused < len(found) / 4


def test_limits_follow_the_source(spark):
    """Made-up sources: in one, marked-up words are usual; in the other they stand out."""
    rng = random.Random(2)

    def text(share):
        return " ".join(f"w{rng.randrange(10**6)}" + "#" * (rng.random() < share) for _ in range(80))

    rows = [(i, text(0.9), "en", "tagged") for i in range(150)] + [(i + 200, text(0.0), "en", "plain") for i in range(150)]
    rows += [(500, text(0.9), "en", "plain"), (501, text(0.9), "en", "tagged"), (502, None, None, None), (503, "short", "en", "plain")]
    rows += [(504, text(0.0), None, None), (504, text(0.0), None, None), (505, "same words again " * 40, "en", "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = judged(measured(docs))
    assert found.count() == len(rows)
    refused = {(r["doc_id"], r["base_failed"]) for r in found.where("not kept").collect()}
    assert refused == {(500, False), (502, True), (503, True), (505, True)}
    assert judged(measured(docs.limit(0))).count() == 0
