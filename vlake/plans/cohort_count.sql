-- Masked distinct-person count of the cohort request.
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
,
lp as (
  select * from person r
  where (r.transaction_id is null or r.transaction_id not in (select transaction_id from hidden))
    and r.row_id not in (select row_id from tombs where table_name = 'person')
)

, has as (
  select distinct lc.person_id, a.ancestor_concept_id as x
  from lc join concept_ancestor a on a.descendant_concept_id = lc.condition_concept_id
  where a.ancestor_concept_id in (4100003, 4100007)
),
members as (
  select p.person_id from lp p
  where (coalesce(p.gender_concept_id = 7001, false)
         and coalesce(p.year_of_birth between 1950 and 1970, false)
         and exists (select 1 from has h where h.person_id = p.person_id and h.x = 4100003))
     or (coalesce(p.race_concept_id = 7105, false)
         and not exists (select 1 from has h where h.person_id = p.person_id and h.x = 4100007))
)
select (case when count(distinct person_id) = 0 then 0 else greatest(count(distinct person_id), 19) end)::bigint as count from members
