"""Recovery models: training DataFrames, splits, estimators, metrics, bundles and scoring."""
