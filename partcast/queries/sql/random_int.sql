SELECT DISTINCT part_id, (('0x' || md5('42:' || part_id || ':1')[:8])::BIGINT % 6)::INT AS amount
FROM movements WHERE part_id IS NOT NULL
