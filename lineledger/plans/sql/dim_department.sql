SELECT department_id, department_name FROM dept
