"""DataFrame -> DataFrame operators over games, team-games and dimensions."""
