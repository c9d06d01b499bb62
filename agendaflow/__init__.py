"""agendaflow: appointment-notification outbox jobs on Apache Spark.

The package turns clinic appointment tables into a queue of template
messages, selects the messages due at a given time, builds their JSON
payloads, merges delivery outcomes back into the queue and audits tenant
settings, all as DataFrame jobs that run for every tenant at once.
"""

__version__ = "0.1.0"
