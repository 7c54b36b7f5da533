-- References of live samples that do not name exactly one file entry.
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
, refs as (
  select vcf_file_ref as ref_id, 'vcf_file_ref' as column_name from lb where vcf_file_ref is not null
  union all select unnest(index_file_refs), 'index_file_refs' from lb
),
once as (select file_id from dir_entry where is_file_ref group by file_id having count(*) = 1)
select distinct ref_id, column_name from refs where ref_id not in (select file_id from once)
