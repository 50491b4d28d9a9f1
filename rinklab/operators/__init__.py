"""DataFrame -> DataFrame operators: plays, features, summaries, density, preparation, models, evaluation."""
