"""Multinomial logistic regression with a group lasso penalty selected by cross-validation.

MLlib has no group penalty and would require the projected features as dense vectors. This implementation absorbs the
projection and standardisation into the weights, so the rows stay sparse. All folds and penalties are trained together:
each pass over the data updates every model, and a full cross-validation takes about fifteen passes.
"""
