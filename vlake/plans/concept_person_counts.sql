-- Distinct persons under each standard condition concept.
with hidden as (
  select distinct transaction_id from txlog
  where transaction_id is not null
    and transaction_id not in (select transaction_id from txlog where status = 'committed')
),
tombs as (
  select table_name, row_id from tombstone t
  where t.transaction_id is null or t.transaction_id not in (select transaction_id from hidden)
),
lc as (
  select * from condition_occurrence r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'condition_occurrence')
)
select c.concept_id, count(distinct lc.person_id)::bigint as person_count
from concept c
left join concept_ancestor a on a.ancestor_concept_id = c.concept_id
left join lc on lc.condition_concept_id = a.descendant_concept_id
where c.domain_id = 'Condition' and c.standard_concept = 'S'
group by c.concept_id
