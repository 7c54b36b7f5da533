-- Rows reached from samples collected in 2016.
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
, r0 as (select * from lb where year(date_collected) = 2016),
b as (
  select * from lb where row_id in (select row_id from r0)
     or sample_id in (select derived_from from r0 where derived_from is not null)
),
lp as (
  select * from person r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'person')
),
lc as (
  select * from condition_occurrence r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'condition_occurrence')
),
p as (select * from lp where person_id in (select unnest(person_ids) from b)),
c as (select * from lc where person_id in (select person_id from p))
select 'biosample' as table_name, row_id from b
union all select 'person', row_id from p
union all select 'condition_occurrence', row_id from c
