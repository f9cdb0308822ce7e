"""Models learned from the data: occupations, salaries, matching, forecasts, families, selectors and templates."""
