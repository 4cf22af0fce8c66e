SELECT _id AS document_id, origin._index AS origin_index, parent_id, node_id FROM nested_docs
