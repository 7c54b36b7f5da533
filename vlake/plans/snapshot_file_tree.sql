-- Snapshot files and their ancestor folders re-rooted under the dataset id.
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
),
r0 as (select * from lb where lower(trim(tissue)) = 'blood'),
b as (
  select * from lb where row_id in (select row_id from r0)
     or sample_id in (select derived_from from r0 where derived_from is not null)
)
, ids as (select vcf_file_ref as f from b where vcf_file_ref is not null
          union select unnest(index_file_refs) from b),
files as (
  select file_id, dataset_id,
         case when path = '/' then '/' || name else path || '/' || name end as full_path
  from dir_entry where is_file_ref and file_id in (select f from ids)
),
segs as (
  select dataset_id, full_path, string_split(substr(full_path, 2), '/') as parts from files
),
dirs as (
  select distinct dataset_id, '/' || array_to_string(parts[1:k], '/') as d
  from segs, range(1, len(parts)) t(k)
)
select '/' || dataset_id || full_path as tree_path, true as is_file_ref, file_id from files
union all
select '/' || dataset_id || d, false, null from dirs
