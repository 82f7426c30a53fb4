-- Distinct dataset names per retailer and dataset.
SELECT DISTINCT retailer_id, dataset_id, dataset_name FROM named_dataset_columns
