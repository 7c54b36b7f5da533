-- Snapshot of the cohort's persons and, strictly, their condition rows.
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
, roots as (
  select * from lp where gender_concept_id = 7001 and year_of_birth between 1950 and 1970
    and person_id in (select lc.person_id from lc join concept_ancestor a
                      on a.descendant_concept_id = lc.condition_concept_id
                      where a.ancestor_concept_id = 4100003)
)
select 'person' as table_name, row_id from roots
union all
select 'condition_occurrence', row_id from lc where person_id in (select person_id from roots)
