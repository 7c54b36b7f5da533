-- Parsed object URIs of five forms built from every file entry.
with u as (
  select distinct uri from (
    select 'drs://drs.example.org/v1_' || dataset_id || '_' || file_id as uri from dir_entry where is_file_ref
    union all select 'drs://drs.example.org/v2_' || file_id from dir_entry where is_file_ref
    union all select 'drs://drs.example.org:v2_' || file_id from dir_entry where is_file_ref
    union all select 'drs://drs.example.org/v3_' || file_id from dir_entry where is_file_ref
    union all select 'http://drs.example.org/v2_' || file_id from dir_entry where is_file_ref)
),
a as (
  select uri, starts_with(uri, 'drs://') as is_drs,
         regexp_extract(uri, '^drs://([^/]*)', 1) as authority,
         regexp_extract(uri, '^drs://[^/]*/(.*)$', 1) as path_part
  from u
),
b as (
  select uri, is_drs,
         case when contains(authority, ':') then split_part(authority, ':', 1) else authority end as host,
         case when contains(authority, ':') then substr(authority, instr(authority, ':') + 1)
              else replace(path_part, '/', '') end as object_id
  from a
),
c as (
  select uri, host, string_split(object_id, '_') as parts,
         is_drs and ((split_part(object_id, '_', 1) = 'v1' and len(string_split(object_id, '_')) = 3)
                     or (split_part(object_id, '_', 1) = 'v2' and len(string_split(object_id, '_')) = 2)) as valid
  from b
)
select uri, case when valid then host end as host, case when valid then parts[1] end as version,
       case when valid and parts[1] = 'v1' then parts[2] end as snapshot_id,
       case when valid then parts[len(parts)] end as file_id, valid
from c
