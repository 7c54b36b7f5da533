-- Domain of every concept used by live condition rows.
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
select i.concept_id, c.domain_id, c.concept_name, c.concept_id is not null as found
from (select distinct condition_concept_id as concept_id from lc) i
left join concept c on c.concept_id = i.concept_id
