"""Multi-step pipelines that turn an incoming export into published outputs."""
