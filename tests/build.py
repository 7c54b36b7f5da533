"""Small repositories built by tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

PERSON = ("row_id string, transaction_id string, person_id bigint, gender_concept_id bigint, "
          "year_of_birth int, month_of_birth int, day_of_birth int, birth_datetime timestamp, "
          "race_concept_id bigint, ethnicity_concept_id bigint, person_source_value string")
CONDITION = ("row_id string, transaction_id string, condition_occurrence_id bigint, person_id bigint, "
             "condition_concept_id bigint, condition_start_date date, condition_end_date date, "
             "condition_type_concept_id bigint, condition_status string, condition_source_value string")
BIOSAMPLE = ("row_id string, transaction_id string, sample_id string, person_ids array<bigint>, "
             "date_collected date, derived_from string, tissue string, vcf_file_ref string, "
             "index_file_refs array<string>, read_count bigint, quality_score double, notes string")
TOMBSTONE = ("table_name string, row_id string, load_tag string, flight_id string, transaction_id string, "
             "deleted_at timestamp, deleted_by string")
TXLOG = ("transaction_id string, status string, lock string, description string, created_at timestamp, "
         "created_by string, terminated_at timestamp, terminated_by string")
ANCESTOR = ("ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int, "
            "max_levels_of_separation int")
CONCEPT = ("concept_id bigint, concept_name string, domain_id string, vocabulary_id string, "
           "concept_class_id string, standard_concept string, concept_code string, valid_start_date date, "
           "valid_end_date date, invalid_reason string")
RELATIONSHIP = ("concept_id_1 bigint, concept_id_2 bigint, relationship_id string, valid_start_date date, "
                "valid_end_date date, invalid_reason string")
LANDING = ("request_id string, target_table string, strategy string, format string, load_tag string, "
           "transaction_id string, file_name string, line_no bigint, line string, landed_at timestamp")
DIR_ENTRY = ("file_id string, is_file_ref boolean, path string, name string, dataset_id string, "
             "load_tag string, checksum_crc32c string, checksum_md5 string, size bigint")

SCHEMAS = {"person": PERSON, "condition_occurrence": CONDITION, "biosample": BIOSAMPLE,
           "tombstone": TOMBSTONE, "txlog": TXLOG, "concept_ancestor": ANCESTOR, "concept": CONCEPT,
           "concept_relationship": RELATIONSHIP, "landing": LANDING, "dir_entry": DIR_ENTRY}

T0 = dt.datetime(2021, 1, 1)


def ts(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def person(row_id, tx, pid, gender=7001, year=1960, race=7101, source="P"):
    return (row_id, tx, pid, gender, year, None, None, None, race, None, source)


def condition(row_id, tx, cid, pid, concept, day=dt.date(2020, 1, 1), status=None):
    return (row_id, tx, cid, pid, concept, day, None, 1, status, "code")


def sample(row_id, tx, sid, persons=(), derived=None, tissue="blood", vcf=None, index=(), reads=None,
           quality=None, collected=dt.date(2020, 1, 1)):
    return (row_id, tx, sid, list(persons), collected, derived, tissue, vcf, list(index), reads, quality, None)


def tomb(table, row_id, tx=None, when=0):
    return (table, row_id, "tag", "flight", tx, ts(when), "someone")


def tx_rows(tx, status, created=0, terminated=None):
    rows = [(tx, "active", "lock", None, ts(created), "someone", None, None)]
    if status in ("committed", "rolled_back"):
        rows.append((tx, status, None, None, ts(created), "someone", ts(terminated if terminated is not None
                                                                         else created + 1), "someone"))
    return rows


def repository(spark, tables: dict) -> str:
    """Write the given tables (empty when absent) into a fresh folder."""
    root = tempfile.mkdtemp(prefix="vlake-test-repo-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
