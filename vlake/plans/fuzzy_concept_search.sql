-- Standard condition concepts within 5 edits of 'CHRONIC DISORDR OF LUNGS' (upper-cased).
select concept_id, concept_name, d as distance from (
  select concept_id, concept_name,
         cast(levenshtein(upper(concept_name), upper('CHRONIC DISORDR OF LUNGS')) as integer) as d
  from concept where domain_id = 'Condition' and standard_concept = 'S') where d <= 5
