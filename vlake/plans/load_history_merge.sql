-- Retried load results not yet recorded (null file ids never match).
select b.* from load_history b
where not exists (select 1 from load_history h
                  where h.load_tag = b.load_tag and h.load_time = b.load_time and h.file_id = b.file_id)
