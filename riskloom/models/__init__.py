"""Credit default models: training, selection, releases, scoring and explainability."""
