-- Direct standard children of concept 4100000 with masked counts.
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
, kids as (
  select distinct c.concept_id, c.concept_name, c.concept_code
  from concept_relationship r join concept c on c.concept_id = r.concept_id_2
  where r.concept_id_1 = 4100000 and r.relationship_id = 'Subsumes' and c.standard_concept = 'S'
),
n as (
  select k.concept_id, count(distinct lc.person_id) as n
  from kids k
  left join concept_ancestor a on a.ancestor_concept_id = k.concept_id
  left join lc on lc.condition_concept_id = a.descendant_concept_id
  group by k.concept_id
)
select k.concept_id, k.concept_name, k.concept_code,
       (case when n.n = 0 then 0 else greatest(n.n, 19) end)::bigint as count,
       exists (select 1 from concept_ancestor a join concept d on d.concept_id = a.descendant_concept_id
               where a.ancestor_concept_id = k.concept_id and a.descendant_concept_id <> k.concept_id
                 and a.min_levels_of_separation <= 1 and d.standard_concept = 'S') as has_children
from kids k join n using (concept_id)
