-- For every ancestor of concept 4100500, its direct standard children.
with parents as (
  select distinct ancestor_concept_id as parent_id from concept_ancestor
  where descendant_concept_id = 4100500 and ancestor_concept_id <> 4100500
),
pairs as (
  select distinct r.concept_id_1 as parent_id, r.concept_id_2 as child_id
  from concept_relationship r
  join concept p on p.concept_id = r.concept_id_1 and p.standard_concept = 'S'
  join concept c on c.concept_id = r.concept_id_2 and c.standard_concept = 'S'
  where r.relationship_id = 'Subsumes' and r.concept_id_1 in (select parent_id from parents)
)
select pr.parent_id, pr.child_id, c.concept_name as child_name, c.concept_code as child_code,
       exists (select 1 from concept_ancestor a join concept d on d.concept_id = a.descendant_concept_id
               where a.ancestor_concept_id = pr.child_id and a.descendant_concept_id <> pr.child_id
                 and a.min_levels_of_separation <= 1 and d.standard_concept = 'S') as has_children
from pairs pr join concept c on c.concept_id = pr.child_id
