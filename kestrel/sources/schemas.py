"""One explicit schema per table; readers never infer the types of the project's files."""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PROFILES = _schema(("id", LongType()), ("name", StringType()), ("nationality", StringType()),
                   ("country_code", IntegerType()), ("hobby", StringType()))
FRIENDSHIPS = _schema(("friendship_id", LongType()), ("person_a", LongType()), ("person_b", LongType()),
                      ("since", LongType()), ("description", StringType()))
ACCESS_LOG = _schema(("access_id", LongType()), ("by_who", LongType()), ("what_page", LongType()),
                     ("access_type", StringType()), ("access_time", LongType()))
POINTS = _schema(("point_id", LongType()), ("x", DoubleType()), ("y", DoubleType()))
PEOPLE = _schema(("id", StringType()), ("x", LongType()), ("y", LongType()), ("name", StringType()),
                 ("age", LongType()), ("infected", StringType()))
INFECTED = _schema(("id", StringType()), ("x", LongType()), ("y", LongType()), ("name", StringType()),
                   ("age", LongType()))
CUSTOMERS = _schema(("id", LongType()), ("name", StringType()), ("age", LongType()),
                    ("country_code", IntegerType()), ("salary", LongType()))
PURCHASES = _schema(("trans_id", LongType()), ("cust_id", LongType()), ("trans_total", DoubleType()),
                    ("item_num", LongType()), ("trans_desc", StringType()))

TABLES = {
    "profiles": PROFILES,
    "friendships": FRIENDSHIPS,
    "access_log": ACCESS_LOG,
    "points": POINTS,
    "people": PEOPLE,
    "infected": INFECTED,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
}
