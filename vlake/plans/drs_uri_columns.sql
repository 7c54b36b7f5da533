-- Object URIs of the blood-tissue snapshot's file references.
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
select row_id, 'drs://drs.example.org/v2_' || vcf_file_ref as vcf_uri,
       list_transform(index_file_refs, lambda x: 'drs://drs.example.org/v2_' || x) as index_uris
from b
