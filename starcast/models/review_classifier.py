"""Star rating classifier that combines a vocabulary, scaling, low-rank projection and multinomial lasso."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, lit

from starcast.functions.ratings import STAR_CLASSES, has_valid_stars
from starcast.models.gram import Gram
from starcast.models.multinomial.lasso import (
    NUM_FOLDS,
    MultinomialModel,
    fit_multinomial_lasso,
)
from starcast.models.multinomial.path import MultinomialPath, fit_multinomial_lasso_path
from starcast.models.review_features import STANDARD_EXTRAS, ReviewEncoder
from starcast.models.sparse import append_constant_feature
from starcast.models.spectrum import Spectrum
from starcast.operators.encoding import Scaling
from starcast.runtime import create_local_df
from starcast.sources.outputs import OutputFolder

ALL_ROWS, LABELLED_ROWS = range(2)


def fit_spectrum(
    stemmed_df: DataFrame,
    encoder: ReviewEncoder,
    extras: Sequence[str] = STANDARD_EXTRAS,
) -> Spectrum:
    """Compute the leading singular vectors of the review feature matrix."""
    return Spectrum.of(
        Gram.of(
            encoder.encode(stemmed_df, extras).select("features"),
            len(encoder.feature_names(extras)),
        )
    )


@dataclass(frozen=True)
class ReviewClassifier:
    """Predicts the star rating of stemmed reviews (see ``review_features.digest``)."""

    encoder: ReviewEncoder
    extras: Sequence[str]
    spectrum: Spectrum
    model: MultinomialModel

    @classmethod
    def fit(
        cls,
        stemmed_df: DataFrame,
        extras: Sequence[str] = STANDARD_EXTRAS,
        n_folds: int = NUM_FOLDS,
    ) -> "ReviewClassifier":
        """Fit the feature transforms on all rows, and the weights on rows with a valid star rating."""
        return TrainingReviews.of(stemmed_df, extras).classifier(extras, n_folds)

    def predict(self, stemmed_df: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add ``predicted_stars`` and the class probabilities ``p1`` to ``p5``. Ties resolve to the lowest rating.

        With ``out_of_fold``, each training review is scored by the model that held out its fold.
        """
        classes = list(self.model.classes)
        probs = col("_probabilities")
        scored_df = self.encoder.encode(stemmed_df, self.extras).withColumn(
            "_probabilities",
            self.model.probabilities(
                self.spectrum.project, "row_id" if out_of_fold else None
            ),
        )
        prediction = element_at(
            lit(classes), array_position(probs, array_max(probs)).cast("int")
        )
        prob_cols = [
            (probs[classes.index(stars)] if stars in classes else lit(0.0)).alias(
                f"p{stars}"
            )
            for stars in STAR_CLASSES
        ]
        return scored_df.select(
            *stemmed_df.columns, prediction.alias("predicted_stars"), *prob_cols
        )

    def save(self, outputs: OutputFolder, name: str, kept_stems: Sequence[str]) -> None:
        """Save the projection, the weights table and the stems used to preprocess the reviews."""
        self.spectrum.save(outputs, f"{name}_directions")
        feature_names = self.encoder.feature_names(self.extras)
        rows = zip(range(len(feature_names)), feature_names, self.model.weights.T)
        outputs.write_table(
            name,
            create_local_df(
                outputs.spark,
                rows,
                "position int, feature string, weights array<double>",
            ),
            kept_stems=list(kept_stems),
            extras=list(self.extras),
            length=astuple(self.encoder.length),
            classes=list(self.model.classes),
            intercepts=self.model.intercepts.tolist(),
            penalty=self.model.penalty,
            cv_deviances=list(self.model.cv_deviances.items()),
        )

    @classmethod
    def load(
        cls, outputs: OutputFolder, name: str
    ) -> tuple["ReviewClassifier", list[str]]:
        """Load a saved model and the stems needed to preprocess new reviews."""
        manifest = outputs.manifest(name)
        table = outputs.read_table(name).toArrow().sort_by("position")
        vocabulary = table["feature"].to_pylist()[
            : len(table) - len(manifest["extras"])
        ]
        encoder = ReviewEncoder(vocabulary, Scaling(*manifest["length"]))
        model = MultinomialModel(
            classes=manifest["classes"],
            weights=np.stack(table["weights"].to_numpy(), axis=1),
            intercepts=np.array(manifest["intercepts"]),
            penalty=manifest["penalty"],
            cv_deviances=dict(manifest["cv_deviances"]),
        )
        return (
            cls(
                encoder,
                manifest["extras"],
                Spectrum.load(outputs, f"{name}_directions"),
                model,
            ),
            manifest["kept_stems"],
        )


@dataclass(frozen=True)
class TrainingReviews:
    """Training data shared by classifiers that use the same reviews with any subset of ``extras``.

    ``gram`` holds Gram matrices of the terms, all extras and a constant: one over all rows, one over labelled rows.
    """

    labelled: DataFrame
    encoder: ReviewEncoder
    extras: Sequence[str]
    gram: Gram

    @classmethod
    def of(cls, stemmed_df: DataFrame, extras: Sequence[str]) -> "TrainingReviews":
        encoder = ReviewEncoder.fit(stemmed_df)
        n_features = len(encoder.feature_names(extras))
        is_labelled = has_valid_stars().eqNullSafe(True)
        features_df = encoder.encode(stemmed_df, extras).select(
            append_constant_feature(n_features), is_labelled.alias("is_labelled")
        )
        gram = Gram.of(
            features_df,
            n_features + 1,
            lambda batch, _: np.array([np.ones(len(batch)), batch["is_labelled"]]),
        )
        return cls(stemmed_df.where(is_labelled), encoder, extras, gram)

    def classifier(
        self, extras: Sequence[str], n_folds: int = NUM_FOLDS
    ) -> ReviewClassifier:
        """Fit the projection and the weights on the term counts and the given extra features."""
        spectrum, train_df, gram = self._projected(extras)
        model = fit_multinomial_lasso(
            train_df, "row_id", "stars", spectrum.directions, n_folds, gram=gram
        )
        return ReviewClassifier(self.encoder, extras, spectrum, model)

    def path(self, extras: Sequence[str], n_folds: int = NUM_FOLDS) -> MultinomialPath:
        """Fit the classifier's weights along the full regularisation path."""
        spectrum, train_df, gram = self._projected(extras)
        return fit_multinomial_lasso_path(
            train_df, "row_id", "stars", spectrum.directions, n_folds, gram
        )

    def _projected(self, extras: Sequence[str]) -> tuple[Spectrum, DataFrame, Gram]:
        """Return the spectrum of all rows, the encoded labelled rows, and the Gram matrix of the labelled rows."""
        index_by_name = {
            name: i for i, name in enumerate(self.encoder.feature_names(self.extras))
        }
        indices = [index_by_name[name] for name in self.encoder.feature_names(extras)]
        spectrum = Spectrum.of(self.gram.choose(ALL_ROWS, indices))
        train_df = self.encoder.encode(self.labelled, extras)
        return (
            spectrum,
            train_df,
            self.gram.choose(LABELLED_ROWS, [*indices, len(index_by_name)]),
        )
