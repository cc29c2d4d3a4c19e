"""Contact tracing: who was within a radius of an infected person.

The distance join is an equi-join on grid cells: with cells as wide as the radius, every pair
within the radius lies in the same or a neighbouring cell. Only the infected side is expanded
to its 3 x 3 block of cells, so each pair is produced once; the exact distance test then runs on
the joined rows. A crowded cell is one join key with very many pairs, so cells are counted first, and
those with too many pairs are cut into parts that different tasks compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import grid_cell, squared_distance
from kestrel.session import saved

PERSON_COLUMNS = ["id", "x", "y", "name", "age"]
_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
# A part of a crowded cell holds about this many rows of each side, so about 4 million pairs.
PART_ROWS = 2000


def _in_parts(persons: DataFrame, sources: DataFrame, part_rows: int) -> tuple[DataFrame, DataFrame]:
    """Give both sides the columns ``part`` and ``source_part``, so that no part of a cell has too many pairs.

    In a cell with p persons and s sources, the persons are dealt into p / part_rows parts and the sources into
    s / part_rows. Each person row is repeated for all parts of the sources and each source row for all parts of
    the persons, so every pair still meets exactly once. Cells with few pairs stay whole.
    """
    cells = (persons.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("persons"))
             .join(sources.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("sources")), ["cx", "cy"])
             .where(F.col("persons") * F.col("sources") > part_rows**2)
             .select("cx", "cy", *[F.ceil(F.col(x) / part_rows).alias(f"{x}_parts") for x in ("persons", "sources")]))
    cells = saved(cells, "crowded-cells")
    dealt = lambda id_col, parts: F.pmod(F.xxhash64(id_col), F.coalesce(parts, F.lit(1)))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(parts, F.lit(1)) - 1))
    drop = ("persons_parts", "sources_parts")
    return (persons.join(cells, ["cx", "cy"], "left").withColumn("part", dealt("id", F.col("persons_parts")))
            .withColumn("source_part", every(F.col("sources_parts"))).drop(*drop),
            sources.join(cells, ["cx", "cy"], "left").withColumn("source_part", dealt("infected_id", F.col("sources_parts")))
            .withColumn("part", every(F.col("persons_parts"))).drop(*drop))


def people_by_status(people: DataFrame, status: str = "yes") -> DataFrame:
    """People whose flag equals the value exactly (case and spaces matter, NULL never matches)."""
    return people.where(F.col("infected") == F.lit(status))


PEOPLE_BY_INFECTION_STATUS_SQL = """
SELECT id, x, y, name, age, infected FROM people WHERE infected = 'yes'
"""


def close_contacts(people: DataFrame, infected: DataFrame, radius: float = 6, part_rows: int | None = PART_ROWS,
                   dedupe_infected: bool = True, dedupe_people: bool = True) -> DataFrame:
    """Every (person, infected person) pair with squared distance <= radius^2 and different ids.

    Repeated rows on either side give no extra pairs. The streamed alerts pass
    ``dedupe_infected=False`` (their running aggregation absorbs repeated reports) and
    ``dedupe_people=False`` with a people table staged once without copies, so the static side is
    not shuffled again for every micro-batch. They also pass ``part_rows=None``, as the cells of a stream
    can't be counted. -> id, x, y, name, age, infected_id
    """
    cell = float(radius) if radius > 0 else 1.0
    persons = people.select(*PERSON_COLUMNS)
    if dedupe_people:
        persons = persons.distinct()
    persons = (persons
               .withColumn("cx", grid_cell(F.col("x"), cell))
               .withColumn("cy", grid_cell(F.col("y"), cell)))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS])
    reported = infected.select(F.col("id").alias("infected_id"), F.col("x").alias("ix"), F.col("y").alias("iy"))
    if dedupe_infected:
        reported = reported.distinct()
    sources = (reported.withColumn("o", F.explode(offsets))
               .withColumn("cx", grid_cell(F.col("ix"), cell) + F.col("o.dx"))
               .withColumn("cy", grid_cell(F.col("iy"), cell) + F.col("o.dy"))
               .drop("o"))
    keys = ["cx", "cy"]
    if part_rows:
        persons, sources = _in_parts(persons, sources, part_rows)
        keys += ["part", "source_part"]
    joined = persons.join(sources, keys, "inner")
    near = squared_distance(F.col("x"), F.col("y"), F.col("ix"), F.col("iy")) <= F.lit(float(radius) ** 2)
    return (joined.where(near & (F.col("id") != F.col("infected_id")))
            .select(*PERSON_COLUMNS, "infected_id"))


CLOSE_CONTACT_PAIRS_SQL = """
SELECT DISTINCT p.id, p.x, p.y, p.name, p.age, i.id AS infected_id
FROM people p JOIN infected i
  ON (p.x - i.x) * (p.x - i.x) + (p.y - i.y) * (p.y - i.y) <= 36 AND p.id <> i.id
"""


def people_at_risk(people: DataFrame, infected: DataFrame, radius: float = 6, part_rows: int = PART_ROWS) -> DataFrame:
    """Each person in ``close_contacts`` once, with the smallest infected id as witness.

    Both sides are deduplicated before the join (copies combine inside each map task), so a row
    copied many times never multiplies the join output.
    """
    pairs = close_contacts(people, infected, radius, part_rows)
    return pairs.groupBy(*PERSON_COLUMNS).agg(F.min("infected_id").alias("infected_id"))


PEOPLE_AT_RISK_SQL = """
SELECT p.id, p.x, p.y, p.name, p.age, min(i.id) AS infected_id
FROM (SELECT DISTINCT id, x, y, name, age FROM people) p JOIN infected i
  ON (p.x - i.x) * (p.x - i.x) + (p.y - i.y) * (p.y - i.y) <= 36 AND p.id <> i.id
GROUP BY p.id, p.x, p.y, p.name, p.age
"""


def contact_counts(people: DataFrame, radius: float = 6, part_rows: int = PART_ROWS) -> DataFrame:
    """For each 'yes' person, the number of distinct 'no' people within the radius.

    Zero counts are absent. -> infected_id, contact_count
    """
    sick = people_by_status(people, "yes")
    healthy = people_by_status(people, "no")
    pairs = close_contacts(healthy, sick, radius, part_rows)
    return pairs.groupBy("infected_id").agg(F.count(F.lit(1)).alias("contact_count"))


INFECTED_CONTACT_COUNTS_SQL = """
SELECT i.id AS infected_id, count(DISTINCT h.id) AS contact_count
FROM (SELECT DISTINCT id, x, y FROM people WHERE infected = 'yes') i
JOIN (SELECT DISTINCT id, x, y FROM people WHERE infected = 'no') h
  ON (h.x - i.x) * (h.x - i.x) + (h.y - i.y) * (h.y - i.y) <= 36 AND h.id <> i.id
GROUP BY i.id
"""


EVERY_NTH_PERSON_SQL = """
SELECT position, id, x, y, name, age, infected FROM (
  SELECT row_number() OVER (ORDER BY id, x, y, name, age, infected) AS position, *
  FROM people)
WHERE position % 200 = 0
"""
