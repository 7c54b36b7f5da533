-- The columns of the dataset tables as recorded after visits were added.
with links(source, target) as (values
  ('biosample.derived_from', 'biosample.sample_id'), ('biosample.person_ids', 'person.person_id'),
  ('person.person_id', 'condition_occurrence.person_id'), ('person.person_id', 'visit.person_id'), ('condition_occurrence.visit_id', 'visit.visit_id')),
columns(t, c, k) as (values
  ('person', 'person_id', 'bigint'), ('person', 'gender_concept_id', 'bigint'), ('person', 'year_of_birth', 'int'), ('person', 'month_of_birth', 'int'),
  ('person', 'day_of_birth', 'int'), ('person', 'birth_datetime', 'timestamp'), ('person', 'race_concept_id', 'bigint'),
  ('person', 'ethnicity_concept_id', 'bigint'), ('person', 'person_source_value', 'string'),
  ('condition_occurrence', 'condition_occurrence_id', 'bigint'), ('condition_occurrence', 'person_id', 'bigint'),
  ('condition_occurrence', 'condition_concept_id', 'bigint'), ('condition_occurrence', 'condition_start_date', 'date'),
  ('condition_occurrence', 'condition_end_date', 'date'), ('condition_occurrence', 'condition_type_concept_id', 'bigint'),
  ('condition_occurrence', 'condition_status', 'string'), ('condition_occurrence', 'condition_source_value', 'string'),
  ('condition_occurrence', 'visit_id', 'bigint'),
  ('biosample', 'sample_id', 'string'), ('biosample', 'person_ids', 'array<bigint>'), ('biosample', 'date_collected', 'date'),
  ('biosample', 'derived_from', 'string'), ('biosample', 'tissue', 'string'), ('biosample', 'vcf_file_ref', 'string'),
  ('biosample', 'index_file_refs', 'array<string>'), ('biosample', 'read_count', 'bigint'), ('biosample', 'quality_score', 'double'), ('biosample', 'notes', 'string'),
  ('visit', 'visit_id', 'bigint'), ('visit', 'person_id', 'bigint'), ('visit', 'visit_date', 'date'), ('visit', 'visit_notes', 'array<string>'))
select t as table_name, c as column_name, k as data_type,
  coalesce((select list(target order by target) from links where source = t || '.' || c), []) as refers_to
from columns
