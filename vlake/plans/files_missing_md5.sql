-- Files whose stored md5 is null or empty.
select file_id, gspath, size from file_meta where checksum_md5 is null or checksum_md5 = ''
