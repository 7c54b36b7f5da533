-- Live person rows after the merge requests, in request order.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lp as (
  select * from person r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'person')
)
,
lines as (
  select distinct request_id, file_name, line_no, line, landed_at from landing
  where strategy = 'merge' and target_table = 'person' and format = 'json' and transaction_id is null
),
ord as (select request_id, min(landed_at) as first from lines group by request_id),
p as (select request_id, try_cast(line as json) as j from lines),
chk as (select request_id, j, coalesce(json_type(j) = 'OBJECT', false) and 
  coalesce(json_type(j, '$.person_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.gender_concept_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.race_concept_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.ethnicity_concept_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.year_of_birth') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.month_of_birth') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.day_of_birth') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.birth_datetime') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.person_source_value') in ('VARCHAR', 'NULL'), true) as fits from p),
rows as (select request_id, fits, cast(json_extract(j, '$.person_id') as bigint) as person_id,
  cast(json_extract(j, '$.gender_concept_id') as bigint) as gender_concept_id,
  cast(json_extract(j, '$.year_of_birth') as integer) as year_of_birth,
  cast(json_extract(j, '$.month_of_birth') as integer) as month_of_birth,
  cast(json_extract(j, '$.day_of_birth') as integer) as day_of_birth,
  try_cast(json_extract_string(j, '$.birth_datetime') as timestamptz) as birth_datetime,
  cast(json_extract(j, '$.race_concept_id') as bigint) as race_concept_id,
  cast(json_extract(j, '$.ethnicity_concept_id') as bigint) as ethnicity_concept_id,
  json_extract_string(j, '$.person_source_value') as person_source_value from chk),
bad as (
  select distinct request_id from rows where not fits or person_id is null
  union select request_id from rows where person_id is not null group by request_id, person_id having count(*) > 1
)
, unmatched as (
  select distinct r.request_id from rows r
  where r.person_id is not null and (select count(*) from lp where lp.person_id = r.person_id) <> 1
),
staged as (
  select r.*, o.first from rows r join ord o using (request_id)
  where request_id not in (select request_id from bad) and request_id not in (select request_id from unmatched)
),
m as (
  select person_id,
         arg_max(gender_concept_id, (first, request_id)) filter (where gender_concept_id is not null) as gender_concept_id,
         arg_max(year_of_birth, (first, request_id)) filter (where year_of_birth is not null) as year_of_birth,
         arg_max(month_of_birth, (first, request_id)) filter (where month_of_birth is not null) as month_of_birth,
         arg_max(day_of_birth, (first, request_id)) filter (where day_of_birth is not null) as day_of_birth,
         arg_max(birth_datetime, (first, request_id)) filter (where birth_datetime is not null) as birth_datetime,
         arg_max(race_concept_id, (first, request_id)) filter (where race_concept_id is not null) as race_concept_id,
         arg_max(ethnicity_concept_id, (first, request_id)) filter (where ethnicity_concept_id is not null) as ethnicity_concept_id,
         arg_max(person_source_value, (first, request_id)) filter (where person_source_value is not null) as person_source_value
  from staged group by person_id
)
select l.person_id, coalesce(m.gender_concept_id, l.gender_concept_id) as gender_concept_id,
       coalesce(m.year_of_birth, l.year_of_birth) as year_of_birth,
       coalesce(m.month_of_birth, l.month_of_birth) as month_of_birth,
       coalesce(m.day_of_birth, l.day_of_birth) as day_of_birth,
       coalesce(m.birth_datetime, l.birth_datetime) as birth_datetime,
       coalesce(m.race_concept_id, l.race_concept_id) as race_concept_id,
       coalesce(m.ethnicity_concept_id, l.ethnicity_concept_id) as ethnicity_concept_id,
       coalesce(m.person_source_value, l.person_source_value) as person_source_value
from lp l left join m using (person_id)
