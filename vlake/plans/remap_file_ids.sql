-- Live sample file references rewritten to name-based ids.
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
f as (
  select m.file_id, m.checksum_md5,
         md5((case when e.path = '/' then '/' || e.name else e.path || '/' || e.name end)
             || '#' || m.checksum_md5 || '#' || cast(m.size as varchar)) as h
  from file_meta m join dir_entry e on e.file_id = m.file_id and e.is_file_ref
),
map as (
  select file_id as old_id,
         case when checksum_md5 is null or checksum_md5 = '' then file_id else
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-' ||
         substr('89ab', 1 + (instr('0123456789abcdef', substr(h, 17, 1)) - 1) % 4, 1) ||
         substr(h, 18, 3) || '-' || substr(h, 21, 12) end as new_id
  from f
),
rows as (select * from lb where vcf_file_ref is not null or len(index_file_refs) > 0),
elems as (
  select row_id, unnest(index_file_refs) as x, generate_subscripts(index_file_refs, 1) as pos from rows
),
mapped as (
  select e.row_id, list(m.new_id order by e.pos) as ids from elems e join map m on m.old_id = e.x
  group by e.row_id
)
select r.row_id, r.sample_id, m.new_id as vcf_file_ref, coalesce(a.ids, []) as index_file_refs
from rows r left join map m on m.old_id = r.vcf_file_ref left join mapped a on a.row_id = r.row_id
