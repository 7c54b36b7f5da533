"""The recorded schema of a repository, and changes that only add to it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vlake.sources.state import Relationship, State, current_state, new_folder, read_current, record_state

# Columns that every stored row has beside those of its table.
ROW_COLUMNS = {"row_id": "string", "transaction_id": "string"}


class SchemaChangeError(ValueError):
    """The change would alter or contradict what is recorded; nothing is."""


def record_schema(spark: SparkSession, root: str, tables, relationships: list[Relationship] = ()) -> State:
    """Record the columns of stored tables and how the tables are related."""
    columns = {t: {f.name: f.dataType.simpleString() for f in read_current(spark, root, t).schema if f.name not in ROW_COLUMNS}
               for t in tables}
    state = replace(current_state(spark, root), columns=columns, relationships=[])
    problems = relationship_problems(state, relationships)
    if problems:
        raise SchemaChangeError("; ".join(problems))
    return record_state(spark, root, replace(state, relationships=list(relationships)))


def relationship_problems(state: State, added) -> list[str]:
    """Relationships whose name is taken or that lead from or to an unknown column."""
    problems, names = [], {r.name for r in state.relationships}
    for r in added:
        if r.name in names:
            problems.append(f"relationship {r.name} exists")
        names.add(r.name)
        for table, column in ((r.from_table, r.from_column), (r.to_table, r.to_column)):
            if column not in state.columns.get(table, {}):
                problems.append(f"relationship {r.name} names unknown column {table}.{column}")
    return problems


def update_schema(spark: SparkSession, root: str, tables: dict[str, dict[str, str]] | None = None,
                  columns: dict[str, dict[str, str]] | None = None, relationships: list[Relationship] = ()) -> State:
    """Add tables (column types by name), columns of recorded tables, and relationships, all at once or not at all.

    Adding a column again with its own type changes nothing. Rows stored before read null in
    new columns, or an empty array.
    """
    state = current_state(spark, root)
    problems = [f"table {t} exists" for t in tables or {} if t in state.columns]
    known, added = {t: dict(c) for t, c in (state.columns | (tables or {})).items()}, {t: list(c) for t, c in state.added.items()}
    for table, new in (columns or {}).items():
        if table not in known:
            problems.append(f"table {table} is unknown")
            continue
        for column, kind in new.items():
            old = (ROW_COLUMNS | known[table]).get(column)
            if old is None:
                known[table][column] = kind
                if table in state.columns:
                    added.setdefault(table, []).append(column)
            elif old != kind:
                problems.append(f"column {table}.{column} is {old}, not {kind}")
    changed = replace(state, columns=known, added=added)
    problems += relationship_problems(changed, relationships)
    if problems:
        raise SchemaChangeError("; ".join(problems))
    folders = {t: [new_folder(root, t)] for t in tables or {}}
    for table, (folder,) in folders.items():
        kinds = ", ".join(f"`{c}` {k}" for c, k in (ROW_COLUMNS | known[table]).items())
        spark.createDataFrame([], kinds).write.parquet(folder)
    return record_state(spark, root, replace(changed, folders=state.folders | folders, relationships=[*state.relationships, *relationships]))


def schema_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded column, with the columns that its relationships lead to."""
    state = current_state(spark, root)
    rows = [(t, c, kind, sorted({f"{r.to_table}.{r.to_column}" for r in state.relationships if (r.from_table, r.from_column) == (t, c)}))
            for t, columns in state.columns.items() for c, kind in columns.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, refers_to array<string>")
