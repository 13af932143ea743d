"""The persisted star schema and the steps that stage, load, maintain and publish it."""
