"""Models: a violation-code classifier, linear fits and tree regressors of revenue."""
