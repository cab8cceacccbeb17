"""Default risk models: univariate analysis, multivariate fitting, scoring, drift and segmentation."""
