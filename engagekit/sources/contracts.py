"""Declared table contracts of the photo-sharing network.

Parquet enforces no keys, so the source schema's rules (types, NOT NULL,
lengths, primary keys, UNIQUE, references) are kept here as data and applied
by the loader and the quality operators as Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
TIME = T.TimestampNTZType()


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name an existing ``parent.parent_column``."""

    table: str
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    time_column: str | None = None
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])


# Column lengths the source schema declares (VARCHAR sizes).
USERNAME_MAX = 255
IMAGE_URL_MAX = 355
COMMENT_TEXT_MAX = 255
TAG_NAME_MAX = 255

USERS = TableContract(
    "users", (("id", ID), ("username", TEXT), ("created_at", TIME)),
    required=("id", "username"), key=("id",),
    max_length=(("username", USERNAME_MAX),), time_column="created_at")

PHOTOS = TableContract(
    "photos", (("id", ID), ("image_url", TEXT), ("user_id", ID), ("created_at", TIME)),
    required=("id", "image_url", "user_id"), key=("id",),
    max_length=(("image_url", IMAGE_URL_MAX),), time_column="created_at",
    # the source spells the post time column this way
    aliases={"created_at": ("created_dat",)})

COMMENTS = TableContract(
    "comments",
    (("id", ID), ("comment_text", TEXT), ("user_id", ID), ("photo_id", ID), ("created_at", TIME)),
    required=("id", "comment_text", "user_id", "photo_id"), key=("id",),
    max_length=(("comment_text", COMMENT_TEXT_MAX),), time_column="created_at")

LIKES = TableContract(
    "likes", (("user_id", ID), ("photo_id", ID), ("created_at", TIME)),
    required=("user_id", "photo_id"), key=("user_id", "photo_id"), time_column="created_at")

FOLLOWS = TableContract(
    "follows", (("follower_id", ID), ("followee_id", ID), ("created_at", TIME)),
    required=("follower_id", "followee_id"), key=("follower_id", "followee_id"),
    time_column="created_at")

TAGS = TableContract(
    "tags", (("id", ID), ("tag_name", TEXT), ("created_at", TIME)),
    required=("id", "tag_name"), key=("id",), unique=("tag_name",),
    max_length=(("tag_name", TAG_NAME_MAX),), time_column="created_at")

PHOTO_TAGS = TableContract(
    "photo_tags", (("photo_id", ID), ("tag_id", ID)),
    required=("photo_id", "tag_id"), key=("photo_id", "tag_id"))

TAG_CATEGORIES = TableContract(
    "tag_categories", (("tag_name", TEXT), ("tag_category", TEXT)),
    required=("tag_name", "tag_category"), key=("tag_name",))

SOURCE_TABLES = (USERS, PHOTOS, COMMENTS, LIKES, FOLLOWS, TAGS, PHOTO_TAGS)
ALL_TABLES = SOURCE_TABLES + (TAG_CATEGORIES,)
CONTRACTS = {c.name: c for c in ALL_TABLES}

REFERENCES = (
    Reference("photos", "user_id", "users"),
    Reference("comments", "user_id", "users"),
    Reference("likes", "user_id", "users"),
    Reference("follows", "follower_id", "users"),
    Reference("follows", "followee_id", "users"),
    Reference("comments", "photo_id", "photos"),
    Reference("likes", "photo_id", "photos"),
    Reference("photo_tags", "photo_id", "photos"),
    Reference("photo_tags", "tag_id", "tags"),
)
