SELECT DISTINCT team_name, team_name_short, team_id, team_id_pfr, team_conference, team_division,
    team_conference_pre2002, team_division_pre2002, league_id
FROM team_dim
