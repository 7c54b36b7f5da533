-- Live biosample rows after the merge requests, in request order.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lb as (
  select * from biosample r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'biosample')
)
, lines as (
  select distinct request_id, file_name, line_no, line, landed_at from landing
  where strategy = 'merge' and target_table = 'biosample' and format = 'json' and transaction_id is null
),
ord as (select request_id, min(landed_at) as first from lines group by request_id),
p as (select request_id, try_cast(line as json) as j from lines),
chk as (select request_id, j, coalesce(json_type(j) = 'OBJECT', false) and 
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
       and try_cast(json_extract_string(j, '$.date_collected') as date) is not null), true) as fits from p),
rows as (select request_id, fits, json_extract_string(j, '$.sample_id') as sample_id,
  coalesce(from_json(j -> '$.person_ids', '["BIGINT"]'), []) as person_ids,
  try_cast(json_extract_string(j, '$.date_collected') as date) as date_collected,
  json_extract_string(j, '$.derived_from') as derived_from,
  json_extract_string(j, '$.tissue') as tissue,
  json_extract_string(j, '$.vcf_file_ref') as vcf_file_ref,
  coalesce(from_json(j -> '$.index_file_refs', '["VARCHAR"]'), []) as index_file_refs,
  cast(json_extract(j, '$.read_count') as bigint) as read_count,
  cast(json_extract(j, '$.quality_score') as double) as quality_score,
  json_extract_string(j, '$.notes') as notes,
                json_type(j, '$.person_ids') = 'ARRAY' as has_p, json_type(j, '$.index_file_refs') = 'ARRAY' as has_i
         from chk),
bad as (
  select distinct request_id from rows where not fits or sample_id is null
  union select request_id from rows where sample_id is not null group by request_id, sample_id having count(*) > 1
),
unmatched as (
  select distinct r.request_id from rows r
  where r.sample_id is not null and (select count(*) from lb where lb.sample_id = r.sample_id) <> 1
),
refs as (
  select request_id, vcf_file_ref as ref from rows where vcf_file_ref is not null
  union all select request_id, unnest(index_file_refs) from rows
),
unknown as (select distinct request_id from refs where ref not in (select file_id from dir_entry)),
staged as (
  select r.*, o.first from rows r join ord o using (request_id)
  where request_id not in (select request_id from bad) and request_id not in (select request_id from unmatched)
    and request_id not in (select request_id from unknown)
),
m as (
  select sample_id,
         arg_max(person_ids, (first, request_id)) filter (where len(person_ids) > 0) as person_ids,
         arg_max(date_collected, (first, request_id)) filter (where date_collected is not null) as date_collected,
         arg_max(derived_from, (first, request_id)) filter (where derived_from is not null) as derived_from,
         arg_max(tissue, (first, request_id)) filter (where tissue is not null) as tissue,
         arg_max(vcf_file_ref, (first, request_id)) filter (where vcf_file_ref is not null) as vcf_file_ref,
         arg_max(index_file_refs, (first, request_id)) filter (where len(index_file_refs) > 0) as index_file_refs,
         arg_max(read_count, (first, request_id)) filter (where read_count is not null) as read_count,
         arg_max(quality_score, (first, request_id)) filter (where quality_score is not null) as quality_score,
         arg_max(notes, (first, request_id)) filter (where notes is not null) as notes
  from staged group by sample_id
)
select l.sample_id, coalesce(m.person_ids, l.person_ids) as person_ids,
       coalesce(m.date_collected, l.date_collected) as date_collected,
       coalesce(m.derived_from, l.derived_from) as derived_from, coalesce(m.tissue, l.tissue) as tissue,
       coalesce(m.vcf_file_ref, l.vcf_file_ref) as vcf_file_ref,
       coalesce(m.index_file_refs, l.index_file_refs) as index_file_refs,
       coalesce(m.read_count, l.read_count) as read_count,
       coalesce(m.quality_score, l.quality_score) as quality_score, coalesce(m.notes, l.notes) as notes
from lb l left join m using (sample_id)
