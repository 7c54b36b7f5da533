-- Biosample rows appended by valid JSON append requests without file requests.
with lines as (
  select distinct request_id, file_name, line_no, line, landed_at from landing
  where strategy = 'append' and target_table = 'biosample' and format = 'json'
),
p as (select *, try_cast(line as json) as j from lines),
combined as (
  select distinct request_id from p
  where json_type(j, '$.vcf_file_ref') = 'OBJECT'
     or (json_type(j, '$.index_file_refs') = 'ARRAY'
         and list_bool_or(list_transform(from_json(j -> '$.index_file_refs', '["json"]'),
                                         lambda x: json_type(x) = 'OBJECT')))
),
q as (select * from p where request_id not in (select request_id from combined)),
chk as (
  select request_id, j, coalesce(json_type(j) = 'OBJECT', false) and 
  coalesce(json_type(j, '$.sample_id') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.derived_from') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.tissue') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.vcf_file_ref') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.notes') in ('VARCHAR', 'NULL'), true)
  and coalesce(json_type(j, '$.read_count') in ('UBIGINT', 'BIGINT', 'NULL'), true)
  and coalesce(json_type(j, '$.quality_score') in ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), true)
  and coalesce(json_type(j, '$.person_ids') = 'NULL' or (json_type(j, '$.person_ids') = 'ARRAY'
       and list_bool_and(list_transform(from_json(j -> '$.person_ids', '["json"]'),
                                        lambda x: json_type(x) in ('UBIGINT', 'BIGINT')))), true)
  and coalesce(json_type(j, '$.index_file_refs') = 'NULL' or json_type(j, '$.index_file_refs') = 'ARRAY', true)
  and coalesce(json_type(j, '$.date_collected') = 'NULL' or (json_type(j, '$.date_collected') = 'VARCHAR'
       and regexp_full_match(json_extract_string(j, '$.date_collected'), '\d{4}-\d{2}-\d{2}')
       and try_cast(json_extract_string(j, '$.date_collected') as date) is not null), true) as fits from q
),
rows as (select request_id, fits, json_extract_string(j, '$.sample_id') as sample_id,
  coalesce(from_json(j -> '$.person_ids', '["BIGINT"]'), []) as person_ids,
  try_cast(json_extract_string(j, '$.date_collected') as date) as date_collected,
  json_extract_string(j, '$.derived_from') as derived_from,
  json_extract_string(j, '$.tissue') as tissue,
  json_extract_string(j, '$.vcf_file_ref') as vcf_file_ref,
  coalesce(from_json(j -> '$.index_file_refs', '["VARCHAR"]'), []) as index_file_refs,
  cast(json_extract(j, '$.read_count') as bigint) as read_count,
  cast(json_extract(j, '$.quality_score') as double) as quality_score,
  json_extract_string(j, '$.notes') as notes from chk),
bad as (select distinct request_id from rows where not fits or sample_id is null or date_collected is null),
files as (select file_id from dir_entry where is_file_ref),
refs as (
  select request_id, vcf_file_ref as ref from rows where vcf_file_ref is not null
  union all select request_id, unnest(index_file_refs) from rows
),
unknown as (select distinct request_id from refs where ref not in (select file_id from files))
select request_id, sample_id, person_ids, date_collected, derived_from, tissue, vcf_file_ref,
       index_file_refs, read_count, quality_score, notes
from rows
where request_id not in (select request_id from bad) and request_id not in (select request_id from unknown)
