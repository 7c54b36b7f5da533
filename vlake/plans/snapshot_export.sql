-- Exported biosample table of the blood-tissue snapshot with storage paths.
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
, ok as (select count(*) = count(distinct sample_id) as unique_keys from b),
elems as (
  select row_id, unnest(index_file_refs) as f, generate_subscripts(index_file_refs, 1) as pos from b
),
paths as (
  select e.row_id, list(m.gspath order by e.pos) as index_paths
  from elems e join file_meta m on m.file_id = e.f group by e.row_id
)
select b.row_id, b.sample_id, m.gspath as vcf_path, coalesce(p.index_paths, []) as index_paths
from b left join file_meta m on m.file_id = b.vcf_file_ref
left join paths p on p.row_id = b.row_id
where (select unique_keys from ok)
