"""DataFrame -> DataFrame operators of the personalization dataflow."""
