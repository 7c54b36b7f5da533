-- 'Subsumes' edges between standard concepts.
select distinct r.concept_id_1 as parent_id, r.concept_id_2 as child_id
from concept_relationship r
join concept p on p.concept_id = r.concept_id_1 and p.standard_concept = 'S'
join concept c on c.concept_id = r.concept_id_2 and c.standard_concept = 'S'
where r.relationship_id = 'Subsumes'
