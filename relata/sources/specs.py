"""Declared shape of the site's tables.

Parquet and Spark store a schema but enforce no keys, references, checks or
defaults.  A :class:`TableSpec` keeps those rules beside the schema so that the
integrity jobs (:mod:`relata.operators.integrity`) and the loads
(:mod:`relata.plans.loads`) can apply them as ordinary DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
FLOAT = T.FloatType()
DATE = T.DateType()
STAMP = T.TimestampNTZType()
PRICE = T.DecimalType(11, 2)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` refers to ``parent.parent_column``.

    NULL references always pass.  ``cascade`` marks keys declared
    ``ON UPDATE CASCADE``; all others restrict.
    """

    column: str
    parent: str
    parent_column: str = "id"
    cascade: bool = False


@dataclass(frozen=True)
class DomainRule:
    """A named check on one column; NULL always passes.

    ``kind`` is ``enum`` (value among ``allowed``, exact as stored),
    ``max_length`` (at most ``limit`` characters), ``json`` (parses as JSON) or
    ``non_negative`` (an unsigned column).
    """

    name: str
    column: str
    kind: str
    allowed: tuple[str, ...] = ()
    limit: int = 0


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    comment: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    domains: tuple[DomainRule, ...] = ()
    defaults: dict = field(default_factory=dict)
    column_comments: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


# Values allowed by the declared ENUM columns.
GENDERS = ("M", "W")
REQUEST_STATUSES = ("requested", "approved", "declined", "unfriended")
GAME_OUTCOMES = ("0", "1", "2")

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "users",
            (("id", LONG), ("firstname", STR), ("lastname", STR), ("email", STR),
             ("password_hash", STR), ("phone", LONG), ("created_at", STR), ("updated_at", STR)),
            "Site accounts; created_at and updated_at arrive as legacy d.m.yyyy H:mm text",
            key=("id",),
            column_comments={"password_hash": "Never exposed by public views", "created_at": "d.m.yyyy H:mm text"},
            domains=(
                DomainRule("firstname_len", "firstname", "max_length", limit=50),
                DomainRule("lastname_len", "lastname", "max_length", limit=50),
                DomainRule("email_len", "email", "max_length", limit=120),
            ),
        ),
        TableSpec(
            "profiles",
            (("user_id", LONG), ("gender", STR), ("birthday", DATE), ("photo_id", LONG),
             ("created_at", STAMP), ("hometown", STR), ("is_active", BOOL)),
            "One profile per account",
            key=("user_id",),
            column_comments={"gender": "M or W", "is_active": "Defaults to true when omitted"},
            required=("user_id", "is_active"),
            references=(Reference("user_id", "users", cascade=True), Reference("photo_id", "media")),
            domains=(
                DomainRule("gender_enum", "gender", "enum", allowed=GENDERS),
                DomainRule("hometown_len", "hometown", "max_length", limit=100),
            ),
            defaults={"is_active": True},
        ),
        TableSpec(
            "messages",
            (("id", LONG), ("from_user_id", LONG), ("to_user_id", LONG), ("body", STR),
             ("created_at", STAMP), ("updated_at", STAMP)),
            "Private messages between accounts",
            key=("id",),
            required=("from_user_id", "to_user_id"),
            references=(Reference("from_user_id", "users"), Reference("to_user_id", "users")),
        ),
        TableSpec(
            "media",
            (("id", LONG), ("media_type_id", LONG), ("user_id", LONG), ("body", STR),
             ("filename", STR), ("size", INT), ("metadata", STR), ("created_at", STAMP),
             ("updated_at", STAMP)),
            "Uploaded files; metadata is JSON text",
            key=("id",),
            required=("media_type_id", "user_id"),
            references=(Reference("user_id", "users"),),
            domains=(DomainRule("metadata_json", "metadata", "json"),),
        ),
        TableSpec(
            "likes",
            (("id", LONG), ("user_id", LONG), ("media_id", LONG), ("created_at", STAMP)),
            "Likes given by accounts to media",
            key=("id",),
            required=("user_id", "media_id"),
            references=(Reference("user_id", "users"), Reference("media_id", "media")),
        ),
        TableSpec(
            "friend_requests",
            (("initiator_user_id", LONG), ("target_user_id", LONG), ("status", STR),
             ("requested_at", STAMP), ("updated_at", STAMP)),
            "Friendship requests keyed by the ordered pair of accounts",
            key=("initiator_user_id", "target_user_id"),
            required=("initiator_user_id", "target_user_id"),
            references=(Reference("initiator_user_id", "users"), Reference("target_user_id", "users")),
            domains=(DomainRule("status_enum", "status", "enum", allowed=REQUEST_STATUSES),),
        ),
        TableSpec(
            "catalogs",
            (("id", LONG), ("name", STR)),
            "Shop sections; names are unique by their first 10 characters",
            key=("id",),
        ),
        TableSpec(
            "products",
            (("id", LONG), ("name", STR), ("description", STR), ("price", PRICE),
             ("catalog_id", LONG), ("created_at", STAMP), ("updated_at", STAMP)),
            "Goods for sale",
            key=("id",),
            references=(Reference("catalog_id", "catalogs"),),
            domains=(
                DomainRule("price_unsigned", "price", "non_negative"),
                DomainRule("catalog_id_unsigned", "catalog_id", "non_negative"),
            ),
        ),
        TableSpec(
            "storehouses_products",
            (("id", LONG), ("storehouse_id", LONG), ("product_id", LONG), ("value", LONG),
             ("created_at", STAMP), ("updated_at", STAMP)),
            "Stock of each product in each storehouse",
            key=("id",),
            references=(Reference("product_id", "products"),),
            domains=(
                DomainRule("storehouse_id_unsigned", "storehouse_id", "non_negative"),
                DomainRule("product_id_unsigned", "product_id", "non_negative"),
                DomainRule("value_unsigned", "value", "non_negative"),
            ),
        ),
        TableSpec(
            "shop_orders",
            (("id", LONG), ("user_id", LONG), ("created_at", STAMP), ("updated_at", STAMP)),
            "Orders placed in the shop",
            key=("id",),
            references=(Reference("user_id", "users"),),
            domains=(DomainRule("user_id_unsigned", "user_id", "non_negative"),),
        ),
        TableSpec(
            "games",
            (("id", LONG), ("user1_id", LONG), ("user2_id", LONG), ("outcome", STR),
             ("created_at", STAMP)),
            "Chess games; outcome 1 or 2 names the winning seat, 0 a draw, NULL unfinished",
            key=("id",),
            column_comments={"outcome": "1 first seat won, 2 second seat won, 0 draw, NULL unfinished"},
            required=("user1_id", "user2_id"),
            references=(Reference("user1_id", "users"), Reference("user2_id", "users")),
            domains=(DomainRule("outcome_enum", "outcome", "enum", allowed=GAME_OUTCOMES),),
        ),
        TableSpec(
            "moves",
            (("id", LONG), ("move", STR), ("number_move", LONG), ("game_id", LONG),
             ("color", BOOL), ("seconds", FLOAT), ("created_at", STAMP)),
            "Moves of chess games with their thinking time",
            key=("id",),
            column_comments={"seconds": "Thinking time of the move", "color": "True for the first seat"},
            required=("game_id",),
            references=(Reference("game_id", "games"),),
            domains=(DomainRule("seconds_unsigned", "seconds", "non_negative"),),
        ),
    ]
}

SITE_TABLES = tuple(SPECS)
