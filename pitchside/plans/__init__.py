"""Warehouse jobs: dimensions, facts, standings, scorers, honours, squads, audits."""
