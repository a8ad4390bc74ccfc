"""Groups of spelling variants: words one edit apart, and the form that most texts use.

Two words one edit apart share all two-letter grams that the edit doesn't
touch.  Every word names its three rarest grams, its prefix, and two of them
that don't overlap, its pivots.  One edit can't touch both pivots, so of two
near words at least one has a pivot in the other's prefix, at a place and in
a word of a length that a single edit explains.  Only such pairs are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.text_arrays import slices
from relata.session import parallelism
from relata.sources.store import materialize

WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 5
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_COMMON_GRAMS = 10_000
_PIVOTS_AT_ONCE = 4000
_PAIRS_AT_ONCE = 1 << 21
_DISTINCT_WORDS = 300_000
# How far a word and a gram in it can move by one edit: the word's length, the gram's place.
_SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def counted_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", change: Callable[[object], Callable[[str], str]] | None = None
) -> DataFrame:
    """``(word, n)``: runs of Latin letters with A to Z in lower case, counted in parts to be added up.

    ``change(id)`` may return a function that rewrites the words of that
    document before they are counted.  Null texts have no words.
    """

    def rows(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for own, text in zip(part["id"].to_pylist(), part["text"].cast(pa.binary()), strict=True):
                    found = Counter(WORD.findall((text.as_py() or b"").translate(_LOWER).decode()))
                    if change is None:
                        total.update(found)
                        continue
                    rewrite = change(own)
                    for word, n in found.items():
                        total[rewrite(word)] += n
                if len(total) > _DISTINCT_WORDS:
                    yield rows(total)
                    total.clear()
        yield rows(total)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")


def disjoint_grams(grams: list[tuple[int, str, int]], count: int) -> list[tuple[int, str, int]]:
    """The ``count`` grams ``(frequency, gram, place)`` that don't overlap and are rarest together.

    Going through the places in order, the best choice of k grams so far
    either leaves the gram out or adds it to the best k - 1 grams before it.
    """
    grams = sorted(grams, key=lambda g: g[2])
    best: list[list[tuple[int, list] | None]] = [[(0, [])] + [None] * count]
    for i, gram in enumerate(grams):
        before = i
        while before and grams[before - 1][2] > gram[2] - 2:
            before -= 1
        row = list(best[-1])
        for k in range(1, count + 1):
            rest = best[before][k - 1]
            if rest is not None and (row[k] is None or rest[0] + gram[0] < row[k][0]):
                row[k] = (rest[0] + gram[0], [*rest[1], gram])
        best.append(row)
    return best[-1][count][1]


def prefix_and_pivots(word: str, frequency: dict[str, int]) -> tuple[list[tuple[int, str, int]], list[tuple[int, str, int]]]:
    """The three rarest grams of a word, with all places of the last one, and two disjoint ones of the three."""
    grams = sorted((frequency.get(word[i : i + 2], 0), word[i : i + 2], i) for i in range(len(word) - 1))
    prefix = grams[:3]
    return prefix + [g for g in grams[3:] if g[:2] == prefix[-1][:2]], disjoint_grams(prefix, 2)


def _letters(word: str) -> int:
    """One bit per letter, set if it occurs an odd number of times: one edit changes two bits at most."""
    mask = 0
    for letter in word:
        mask ^= 1 << (ord(letter) * 37 % 63)
    return mask


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for all words of ``words`` one edit apart, in both directions.

    ``words`` has each word of at least four letters once, with its count ``n``.
    It is read twice.  Common keys are dealt over several tasks, each of
    which meets all words that have the key's gram in their prefix.
    """
    spark = words.sparkSession
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    # Any fixed order of grams gives all pairs.  So those beyond the commonest may count as equally rare.
    common = words.select(gram.alias("gram")).groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(_COMMON_GRAMS)
    frequency = {r["gram"]: r["count"] for r in common.collect()}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 5000):
                batch, out = whole.slice(start, 5000), []
                for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
                    prefix, pivots = prefix_and_pivots(word, frequency)
                    letters = _letters(word)
                    places = [(False, g, i, len(word)) for _, g, i in prefix]
                    places += [(True, g, i + move, len(word) + grow) for _, g, i in pivots for grow, move in _SHIFTS]
                    out += [(xxhash.xxh64_intdigest(f"{g} {i} {size}") >> 1, pivot, word, n, letters) for pivot, g, i, size in places]
                columns = zip(*out, strict=True) if out else [[]] * 5
                kinds = (pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "pivot", "word", "n", "letters"]
                )

    spread = words.repartition(parallelism(spark))
    rows = materialize(spark, spread.mapInArrow(keys, "key long, pivot boolean, word string, n long, letters long"), "grams")
    sizes = rows.groupBy("key").agg(F.count_if("pivot").alias("pivots"), F.count_if(~F.col("pivot")).alias("others"))
    sizes = sizes.where("pivots > 0 and others > 0").select("key", F.ceil(F.col("pivots") / _PIVOTS_AT_ONCE).cast("int").alias("parts"))
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    own_part = F.array(F.pmod(F.xxhash64("word"), "parts").cast("int"))
    dealt = rows.join(materialize(spark, sizes, "gram-keys"), "key").withColumn(
        "part", F.explode(F.when(F.col("pivot"), own_part).otherwise(all_parts))
    )
    # A fixed number of tasks: few rows meet, but they make many pairs.
    dealt = dealt.repartition(4 * parallelism(spark), "key", "part").sortWithinPartitions("key", "part")
    pairs = dealt.mapInArrow(_compared, "word string, n long, near string, near_n long").distinct()
    both = [F.struct(*[F.col(c).alias(name) for c, name in zip(order, ("word", "n", "near", "near_n"), strict=True)])
            for order in (("word", "n", "near", "near_n"), ("near", "near_n", "word", "n"))]
    return pairs.select(F.inline(F.array(*both)))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart within runs of equal key and part, each with the smaller word first."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
        runs = _runs(waiting)
        for start, end in runs[:-1]:
            yield from _near_pairs(waiting.slice(start, end - start))
        if runs:
            waiting = waiting.slice(runs[-1][0])
    if waiting is not None and waiting.num_rows:
        yield from _near_pairs(waiting)


def _runs(table: pa.Table) -> list[tuple[int, int]]:
    keys, parts = table["key"].to_numpy(), table["part"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])])) if len(keys) else []
    return list(zip(starts, [*starts[1:], len(keys)], strict=True))


def _near_pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
    pivot = table["pivot"].to_numpy(zero_copy_only=False)
    letters = table["letters"].to_numpy()
    left, right = np.flatnonzero(pivot), np.flatnonzero(~pivot)
    if not len(left) or not len(right):
        return
    words, counts = table["word"].to_pylist(), table["n"].to_pylist()
    step = max(1, _PAIRS_AT_ONCE // len(right))
    for start in range(0, len(left), step):
        some = left[start : start + step]
        a, b = np.nonzero(np.bitwise_count(letters[some, None] ^ letters[right]) <= 2)
        out = []
        for i, j in zip(some[a].tolist(), right[b].tolist(), strict=True):
            if one_edit_apart(words[i], words[j]):
                i, j = (i, j) if words[i] < words[j] else (j, i)
                out.append((words[i], counts[i], words[j], counts[j]))
        if out:
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "near", "near_n"])


def spelling_variants(rows: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 3, factor: int = 2) -> DataFrame:
    """Each word's usual form: a near word at least ``factor`` times as frequent, and where such forms lead.

    ``rows`` has words with counts ``n``, which are added up per word.  Words
    of fewer than ``least_length`` letters (4 at least) or ``least_count``
    occurrences, and null words, are left out, also as forms.  Returns one
    row per word: word, n, n_near (its near words), form (the near word of
    largest count, ties to the smallest, null if none is frequent enough),
    form_n and root (the end of the chain of forms, the word itself without one).
    """
    if least_length < 4:
        raise ValueError("words of fewer than four letters have no two separate grams to be found by")
    spark = rows.sparkSession
    words = rows.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    words = materialize(spark, words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= factor * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(spark, found, "forms")
    # Each round doubles the steps that a word has gone along its chain.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        roots = materialize(spark, roots, "roots")
        if not roots.where("moved").limit(1).count():
            break
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")
        )
    return found.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
