"""DataFrame-to-DataFrame operators of the relay and its reports."""
