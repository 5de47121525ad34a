WITH clean AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team, player_id ORDER BY ingested_at DESC) AS rn FROM boxscores) WHERE rn = 1),
players AS (SELECT * FROM clean WHERE player_id <> 'TEAM'),
played AS (SELECT * FROM players WHERE NOT coalesce(upper(trim(minutes)) = 'DNP', false))
SELECT game_id, team, player_id, season, round_no, minutes FROM played
