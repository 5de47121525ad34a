SELECT b.team, c.club_name, coalesce(c.club_name, b.team) AS display_name
FROM (SELECT DISTINCT team FROM boxscores) b LEFT JOIN clubs c USING (team)
