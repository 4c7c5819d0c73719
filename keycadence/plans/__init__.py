"""Multi-step batch jobs that read and write a store. Each can be rerun after an interruption."""
