"""Small test corpora. All texts, names and addresses are synthetic."""

import os
import random
from collections import namedtuple
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

Doc = namedtuple("Doc", "doc_id text lang source", defaults=("en", "web"))

SYLLABLES = {
    "en": "th er ing tion an re on ed ly ble wh sh ou".split(),
    "de": "sch ung keit ver ge be ein lich tz pf ü ä ß".split(),
    "es": "ción ado que mente ñ os as rr ll ja ue ó í".split(),
    "fi": "kka lla ssä yö inen uu ää tta vat nsa ko hy".split(),
}
# Column names the operators use internally, added to inputs to test for name collisions.
COLLIDING_COLUMNS = (
    "row_key row others key digest origin node label bucket queue size turn slice positions kept "
    "symbols ranks i lines file block task ids host salt held_back prediction _rank _key_hash"
).split()
_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def words(seed, count, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed, count=60, lang="en"):
    return " ".join(words(seed, count, lang)).capitalize() + "."


def create_docs_df(spark, docs, partitions=3):
    """Create a DataFrame of :class:`Doc` rows in input order, plus ``COLLIDING_COLUMNS``."""
    arrow_table = pa.Table.from_pylist(
        [Doc(*doc)._asdict() for doc in docs], pa.schema(_COLUMN_TYPES)
    )
    extra_cols = (f"'extra' AS {name}" for name in COLLIDING_COLUMNS)
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(partitions)
        .selectExpr("*", *extra_cols)
    )


def edge_case_docs():
    """Return docs with nulls in each column, blank and very long texts, duplicate rows and IDs."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\r\n\x0b\x0c"),
        Doc(9004, prose("long", 60_000)),
        Doc(9005, "x" * 20_000),
        Doc(9006, "naïve 日本語の文 🎵🎵 　 end\n\n 42 <|endoftext|> İ\x00"),
        Doc(9007, prose("unlabelled"), None, None),
        Doc(9008, prose("repeat")),
        Doc(9008, prose("repeat")),
        Doc(9009, prose("one use of an id")),
        Doc(9009, prose("another use of it")),
        Doc(None, prose("no id")),
        Doc(None, None, None, None),
        Doc(-(2**63), prose("least id")),
        Doc(2**63 - 1, prose("greatest id")),
    ]


def null_last(value):
    return value is None, value


@cache
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
