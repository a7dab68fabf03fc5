"""DataFrame operators: model build, quality rules, profiling and sales analytics."""
