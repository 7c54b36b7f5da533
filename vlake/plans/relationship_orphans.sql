-- Live rows whose relationship value names no live target row.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lp as (
  select * from person r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'person')
)
,
lc as (
  select * from condition_occurrence r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'condition_occurrence')
)
,
lb as (
  select * from biosample r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'biosample')
)
select distinct 'condition_person' as relationship, row_id, cast(person_id as varchar) as value from lc
where person_id not in (select person_id from lp)
union all
select distinct 'sample_persons', row_id, cast(v as varchar) from (select row_id, unnest(person_ids) as v from lb)
where v not in (select person_id from lp)
union all
select distinct 'sample_parent', row_id, derived_from from lb
where derived_from is not null and derived_from not in (select sample_id from lb)
