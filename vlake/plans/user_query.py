"""User SELECT statements with named parameters over live or snapshot views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vlake.operators.live import Repository, strip_where
from vlake.operators.snapshot import table_view
from vlake.sources.tables import DATASET_TABLES


def register_views(repo: Repository, members: DataFrame | None = None, tables=DATASET_TABLES) -> None:
    """Name each table's view after the table: the live view of a dataset, or,
    given a snapshot membership, the snapshot's view over raw rows."""
    for t in tables:
        df = repo.live(t) if members is None else table_view(repo.table(t), members, t)
        df.createOrReplaceTempView(t)


def run_query(repo: Repository, sql: str, args: dict | None = None,
              members: DataFrame | None = None) -> DataFrame:
    """Run one SELECT; parameters bind as ``:name`` markers, never by text substitution."""
    text = sql.strip().rstrip(";")
    if not text.lower().startswith(("select", "with", "(")):
        raise ValueError("only SELECT statements can be run")
    register_views(repo, members)
    repo.spark.sql(f"select * from (\n{text}\n) limit 0", args=args or {})  # a statement that writes does not parse here
    return repo.spark.sql(text, args=args or {})


# A user's query: women born from a given year with conditions under a concept.
USER_SQL = """
select p.person_id, p.year_of_birth, c.condition_occurrence_id, c.condition_start_date
from person p
join condition_occurrence c on c.person_id = p.person_id
join concept_ancestor a on a.descendant_concept_id = c.condition_concept_id
where p.gender_concept_id = :gender and p.year_of_birth >= :born_from
  and a.ancestor_concept_id = :concept
"""
USER_ARGS = {"gender": 7001, "born_from": 1980, "concept": 4100003}


def user_sql_query(spark: SparkSession, root: str) -> DataFrame:
    """A parameterised user query over the dataset's live views."""
    repo = Repository(spark, root)
    repo.table("concept_ancestor").createOrReplaceTempView("concept_ancestor")
    return run_query(repo, USER_SQL, USER_ARGS)


def filtered_rows(repo: Repository, table: str, filter_text: str | None) -> DataFrame:
    """A live table under a user filter (``where ...``, ``(where ...)`` or a bare predicate)."""
    t = strip_where(filter_text)
    df = repo.live(table)
    return df if t is None else df.where(F.expr(t))
