"""Reading the raw tables and writing leaderboard, report and lane tables."""
