-- Per tabular request: data lines, bad lines and lines missing required values.
with lines as (
  select distinct * from landing
  where strategy in ('append', 'replace', 'merge') and target_table in ('person', 'biosample')
),
js as (select *, try_cast(line as json) as j from lines where format = 'json'),
jb as (
  select request_id,
         not (coalesce(json_type(j) = 'OBJECT', false) and
              case when target_table = 'biosample' then 
  coalesce(json_type(j, '$.sample_id') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.derived_from') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.tissue') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.vcf_file_ref') in ('VARCHAR', 'NULL', 'OBJECT'), true)
  and coalesce(json_type(j, '$.notes') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.read_count') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.quality_score') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
  and coalesce(json_type(j, '$.person_ids') = 'NULL' or (json_type(j, '$.person_ids') = 'ARRAY'
       and list_bool_and(list_transform(from_json(j -> '$.person_ids', '["json"]'),
                                        lambda x: json_type(x) in ('UBIGINT', 'BIGINT')))), true)
  and coalesce(json_type(j, '$.index_file_refs') = 'NULL' or json_type(j, '$.index_file_refs') = 'ARRAY', true)
  and coalesce(json_type(j, '$.date_collected') = 'NULL' or (json_type(j, '$.date_collected') = 'VARCHAR'
       and regexp_full_match(json_extract_string(j, '$.date_collected'), '\d{4}-\d{2}-\d{2}')
       and try_cast(json_extract_string(j, '$.date_collected') as date) is not null), true) else 
  coalesce(json_type(j, '$.person_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.gender_concept_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.race_concept_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.ethnicity_concept_id') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.year_of_birth') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.month_of_birth') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.day_of_birth') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.birth_datetime') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.person_source_value') in ('VARCHAR', 'NULL'), true) end) as bad,
         case when target_table = 'biosample'
              then coalesce(json_extract_string(j, '$.sample_id'), '') = ''
                   or (strategy = 'append' and json_extract_string(j, '$.date_collected') is null)
              else json_extract(j, '$.person_id') is null or json_type(j, '$.person_id') = 'NULL' end as miss
  from js
),
f as (
  select request_id, file_name, line_no, strategy,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: case when x = '' then null
              when starts_with(x, '"') then replace(x[2:-2], '""', '"') else x end) as v
  from lines where format = 'csv'
),
hdr as (select request_id, file_name, len(v) as n from f where line_no = 1),
cb as (
  select f.request_id,
         len(f.v) <> h.n
         or (f.v[2] is not null and not (regexp_full_match(f.v[2], '\d{4}-\d{2}-\d{2}')
                                         and try_cast(f.v[2] as date) is not null))
         or (f.v[6] is not null and not (regexp_full_match(f.v[6], '-?[0-9]+')
                                         and try_cast(f.v[6] as bigint) is not null)) as bad,
         f.v[1] is null or (f.strategy = 'append' and f.v[2] is null) as miss
  from f left join hdr h using (request_id, file_name) where f.line_no > 1
),
allr as (select request_id, coalesce(bad, true) as bad, miss from jb
         union all select request_id, coalesce(bad, true), miss from cb)
select request_id, count(*)::bigint as lines, count(*) filter (where bad)::bigint as bad_lines,
       count(*) filter (where not bad and miss)::bigint as missing_required
from allr group by request_id
