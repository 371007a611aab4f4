"""Salary reports: player salary history, team payrolls and transfers between teams."""
