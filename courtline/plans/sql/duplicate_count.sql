SELECT count(*)::BIGINT AS row_count,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boxscores)))::BIGINT AS repeated,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT game_id, team, player_id FROM boxscores)))::BIGINT AS keys_repeated
FROM boxscores
