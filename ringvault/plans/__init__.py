"""Run plans that orchestrate loads and reports: backfill, yearly schedule and corrections."""
