-- Persons of one race, their conditions and the concepts these name.
with hidden as (
  select transaction_id from txlog group by 1 having not bool_or(status = 'committed')),
dead as (
  select table_name, row_id from tombstone where transaction_id is null or transaction_id not in (select transaction_id from hidden where transaction_id is not null)),
p as (
  select row_id, person_id from person
  where race_concept_id = 7104 and (transaction_id is null or transaction_id not in (select transaction_id from hidden where transaction_id is not null))
    and row_id not in (select row_id from dead where table_name = 'person')),
c as (
  select row_id, condition_concept_id, condition_type_concept_id from condition_occurrence
  where person_id in (select person_id from p) and (transaction_id is null or transaction_id not in (select transaction_id from hidden where transaction_id is not null))
    and row_id not in (select row_id from dead where table_name = 'condition_occurrence'))
select 'person' as table_name, row_id as row_key from p
union all select 'condition_occurrence', row_id from c
union all select 'concept', concept_id::varchar from concept
where concept_id in (select condition_concept_id from c union select condition_type_concept_id from c)
