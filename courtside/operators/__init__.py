"""DataFrame operators: page extraction, current rows, profiles, models, ranking."""
