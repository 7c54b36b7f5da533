-- Top 100 standard condition concepts matching 'LUNG' by masked person count.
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
, cand as (
  select concept_id, concept_name, concept_code from concept
  where domain_id = 'Condition' and standard_concept = 'S'
    and (contains(lower(concept_name), 'lung') or contains(lower(concept_code), 'lung')
         or contains(cast(concept_id as varchar), 'lung'))
),
n as (
  select c.concept_id, count(distinct lc.person_id) as n
  from cand c
  left join concept_ancestor a on a.ancestor_concept_id = c.concept_id
  left join lc on lc.condition_concept_id = a.descendant_concept_id
  group by c.concept_id
)
select c.concept_id, c.concept_name, c.concept_code,
       (case when n.n = 0 then 0 else greatest(n.n, 19) end)::bigint as count, true as has_children
from cand c join n using (concept_id)
order by count desc, concept_id asc limit 100
