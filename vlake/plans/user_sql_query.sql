-- Women born 1980 or later with live conditions under concept 4100003.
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
select p.person_id, p.year_of_birth, c.condition_occurrence_id, c.condition_start_date
from lp p join lc c on c.person_id = p.person_id
join concept_ancestor a on a.descendant_concept_id = c.condition_concept_id
where p.gender_concept_id = 7001 and p.year_of_birth >= 1980 and a.ancestor_concept_id = 4100003
