"""tidewire: relay and monitor message streams with Spark DataFrames.

The library reads recorded or live message logs, forwards payloads while
dropping heartbeats, cuts each subscription's stream into panes that open at
their first message, publishes idle signals and heartbeats, writes text into
sharded files per time window, and reports on traffic, delivery and the relay
fleet's configuration.  Every operator is a function from DataFrame to
DataFrame; the same functions serve batch tables and streaming micro-batches.
"""

__version__ = "0.1.0"
