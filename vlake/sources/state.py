"""What a repository consists of: the folders that hold each table, its columns and the relationships between tables.

A repository starts as one folder per table. Jobs that replace stored data, or change the
schema, write everything new first and then record it in a state file, ``_state/<n>.json``.
The file with the highest number counts. It appears by a rename, so readers switch to all
of it at once, and of two jobs that build on the same state only one can record the next.
Old folders stay for readers that have begun; appends that run beside a replacement of the
same table go to the old folder, so replace tables while nothing else writes to them.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StateConflict(RuntimeError):
    """Another job recorded the next state first."""


@dataclass(frozen=True)
class Relationship:
    """Rows are related where ``from_column`` and ``to_column``, or elements of them, are equal."""

    name: str
    from_table: str
    from_column: str
    to_table: str
    to_column: str


@dataclass(frozen=True)
class State:
    """``folders``: full paths by table; the last one takes appends if it is this repository's own. ``columns``: types by table and column.
    ``added``: columns that older files lack. Tables without an entry are as stored."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    added: dict[str, list[str]] = field(default_factory=dict)
    relationships: list[Relationship] = field(default_factory=list)


def _storage(spark: SparkSession, folder: str):
    """The file system of a folder, as Spark sees it, and a function that makes paths in it."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark._jsc.hadoopConfiguration()), path


def current_state(spark: SparkSession, root: str) -> State:
    folder = f"{root.rstrip('/')}/_state"
    fs, path = _storage(spark, folder)
    if not fs.exists(path(folder)):
        return State()
    numbers = [int(f.getPath().getName().removesuffix(".json")) for f in fs.listStatus(path(folder))
               if f.getPath().getName().endswith(".json")]
    if not numbers:
        return State()
    stream = fs.open(path(f"{folder}/{max(numbers)}.json"))
    try:
        stored = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return State(**stored | {"relationships": [Relationship(**r) for r in stored["relationships"]]})


def record_state(spark: SparkSession, root: str, state: State) -> State:
    """Make ``state``, derived from the current one, the next state."""
    state = replace(state, number=state.number + 1)
    folder = f"{root.rstrip('/')}/_state"
    fs, path = _storage(spark, folder)
    draft, target = path(f"{folder}/{uuid.uuid4()}.draft"), path(f"{folder}/{state.number}.json")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(asdict(state)).encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise StateConflict(f"state {state.number} of {root} is recorded already")
    return state


def table_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    return current_state(spark, root).folders.get(name) or [f"{root.rstrip('/')}/{name}.parquet"]


def new_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4()}.parquet"


def replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> State:
    """Write new contents of tables and switch readers to all of them at once."""
    state = current_state(spark, root)
    folders = {name: new_folder(root, name) for name in tables}
    for name, df in tables.items():
        df.write.parquet(folders[name])
    return record_state(spark, root, replace(state, folders=state.folders | {n: [f] for n, f in folders.items()}))


def append_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> State:
    """Write new rows of several tables, which readers see at once or not at all. Missing tables begin with them."""
    state = current_state(spark, root)
    own = {name: new_folder(root, name) for name in tables}
    write = inheritable_thread_target(spark)(lambda name: tables[name].write.parquet(own[name]))
    with ThreadPoolExecutor(max(1, len(tables))) as side_by_side:
        list(side_by_side.map(write, tables))
    folders = {name: [*(f for f in table_folders(spark, root, name) if exists(spark, f)), own[name]] for name in tables}
    return record_state(spark, root, replace(state, folders=state.folders | folders))


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _storage(spark, folder)
    return fs.exists(path(folder))


def has_table(spark: SparkSession, root: str, name: str) -> bool:
    return exists(spark, table_folders(spark, root, name)[0])


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A folder that jobs append to, which does not exist before the first of them."""
    return spark.read.schema(schema).parquet(folder) if exists(spark, folder) else spark.createDataFrame([], schema)


def branch(spark: SparkSession, source: str, target: str, tables) -> None:
    """Start a repository at ``target`` with the rows of another one, without copying them.

    What the branch writes goes to folders of its own; the source never changes.
    """
    folders = {name: table_folders(spark, source, name) for name in tables}
    record_state(spark, target, replace(current_state(spark, source), number=0, folders=folders))


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of a table with its recorded columns; those that older files lack are null, or empty if arrays."""
    state = current_state(spark, root)
    folders = state.folders.get(name) or [f"{root.rstrip('/')}/{name}.parquet"]
    added = state.added.get(name)
    if not added:
        return spark.read.parquet(*folders)
    stored = spark.read.parquet(folders[0]).schema
    schema = T.StructType([f for f in stored if f.name not in added])
    for column in added:
        schema = schema.add(column, T.DataType.fromDDL(state.columns[name][column]))
    df = spark.read.schema(schema).parquet(*folders)
    arrays = {c: F.coalesce(c, F.array().cast(schema[c].dataType)) for c in added if isinstance(schema[c].dataType, T.ArrayType)}
    return df.withColumns(arrays) if arrays else df
