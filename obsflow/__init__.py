"""obsflow: clinical telemetry on Spark.

Bedside monitors send FHIR ``Observation`` documents for heart rate and oxygen
saturation. obsflow parses them, gates the critical readings into an anomaly
table (in batch and in Structured Streaming), and turns anomalies into clinical
sentences, vectors and a searchable point collection. Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
