"""Customer modelling: selection, regression, evaluation and clustering."""
