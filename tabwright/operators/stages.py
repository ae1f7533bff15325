"""Pipeline stages and a metric of our own, beside those of MLlib. They are saved and loaded with the pipeline."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _OneColumn(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None) -> None:
        super().__init__()
        self._set(**{k: v for k, v in (("inputCol", inputCol), ("outputCol", outputCol)) if v is not None})

    def _value(self, column: Column) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self._value(F.col(self.getInputCol())))


class LogTarget(_OneColumn):
    """ln(1 + x), for a target whose errors count in proportion to its size."""

    def _value(self, column: Column) -> Column:
        return F.log1p(column)


class FromLogTarget(_OneColumn):
    """Takes predictions of a ``LogTarget`` back to its scale, not below 0."""

    def _value(self, column: Column) -> Column:
        return F.greatest(F.expm1(column), F.lit(0.0))


class RelativeError(Evaluator, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Root of the mean squared error relative to the label; null without rows. Smaller is better."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.select(relative_error(self.getLabelCol(), self.getPredictionCol())).first()[0]

    def isLargerBetter(self) -> bool:
        return False


def relative_error(label: str, prediction: str) -> Column:
    return F.sqrt(F.avg(F.pow((F.col(label) - F.col(prediction)) / F.col(label), 2)))
