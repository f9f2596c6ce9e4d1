SELECT *
FROM target_docs ANTI JOIN (SELECT _id FROM bulk_changes WHERE bulk_action = 'delete') USING (_id)
